"""Tables updated incrementally by Structured Streaming as cases, resolutions and files arrive."""
