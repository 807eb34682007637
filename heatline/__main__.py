"""CLI entry point for ``python -m heatline``."""

from heatline.cli import main

if __name__ == "__main__":
    main()
