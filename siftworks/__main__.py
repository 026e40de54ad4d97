"""Entry point for ``python -m siftworks`` and ``spark-submit``."""

import sys

from siftworks.cli import main

sys.exit(main())
