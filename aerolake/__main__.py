"""Entry point for ``python -m aerolake`` and spark-submit."""

import sys

from aerolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
