"""CLI entry point for ``python -m depotmart``."""

import sys

from depotmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
