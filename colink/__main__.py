"""Entry point for ``python -m colink`` and for ``spark-submit``."""

import sys

from colink.cli import main

if __name__ == "__main__":
    sys.exit(main())
