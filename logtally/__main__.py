"""CLI entry point for ``python -m logtally`` and ``spark-submit logtally/__main__.py``."""

from logtally.cli import main

if __name__ == "__main__":
    main()
