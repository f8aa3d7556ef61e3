"""Entry point for ``python -m paystar`` and ``spark-submit``."""

from paystar.cli import main

if __name__ == "__main__":
    main()
