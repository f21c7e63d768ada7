"""CLI entry point for ``python -m fleetcast``."""

from fleetcast.cli import main

if __name__ == "__main__":
    main()
