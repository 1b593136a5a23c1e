"""Case rates (cases raised per resolution) and invalid case rates."""
