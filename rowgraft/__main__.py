"""Entry point for the command-line interface."""

import sys

from rowgraft.cli import main

if __name__ == "__main__":
    sys.exit(main())
