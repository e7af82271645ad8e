"""The entry point for ``python -m cambista`` and for ``spark-submit``."""

from cambista.cli import main

if __name__ == "__main__":
    main()
