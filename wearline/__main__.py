"""Entry point for ``python -m wearline`` and for ``spark-submit``."""

from wearline.cli import main

if __name__ == "__main__":
    main()
