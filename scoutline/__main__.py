"""Entry point for ``python -m scoutline`` and for ``spark-submit``."""

from scoutline.cli import main

if __name__ == "__main__":
    main()
