"""Entry point for ``python -m widelogit`` and for ``spark-submit``."""

from widelogit.cli import main

if __name__ == "__main__":
    main()
