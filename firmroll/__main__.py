"""Entry point for ``python -m firmroll`` and for ``spark-submit``."""

import sys

from firmroll.cli import main

if __name__ == "__main__":
    sys.exit(main())
