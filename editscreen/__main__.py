"""Entry point for ``python -m editscreen`` and ``spark-submit``."""

from editscreen.cli import main

main()
