"""Entry point for ``python -m editlens`` and for spark-submit."""

from editlens.cli import main

if __name__ == "__main__":
    main()
