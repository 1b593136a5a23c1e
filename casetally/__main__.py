"""Entry point for ``python -m casetally``."""

import sys

from casetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
