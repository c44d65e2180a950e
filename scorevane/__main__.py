"""Entry point for ``python -m scorevane`` and ``spark-submit``."""

from scorevane.cli import main

if __name__ == "__main__":
    main()
