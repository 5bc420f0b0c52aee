"""Entry point for ``python -m threshline`` and for ``spark-submit``."""

from threshline.cli import main

if __name__ == "__main__":
    main()
