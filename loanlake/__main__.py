"""Entry point for ``python -m loanlake`` and for ``spark-submit``."""

from loanlake.cli import main

if __name__ == "__main__":
    main()
