"""Entry point for ``python -m playlake`` and ``spark-submit``."""

import sys

from playlake.cli import main

sys.exit(main())
