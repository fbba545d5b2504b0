"""Entry point for ``python -m faultline`` and ``spark-submit``."""

from faultline.cli import main

if __name__ == "__main__":
    main()
