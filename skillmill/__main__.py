"""CLI entry point for ``python -m skillmill``."""

import sys

from skillmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
