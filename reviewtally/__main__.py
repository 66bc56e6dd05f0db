"""Entry point for `python -m reviewtally` and for `spark-submit`."""

from reviewtally.cli import main

if __name__ == "__main__":
    main()
