"""Entry point for ``python -m hinterland`` and ``spark-submit``."""

import sys

from hinterland.cli import main

sys.exit(main())
