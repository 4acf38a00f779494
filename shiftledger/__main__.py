"""Entry point for `python -m shiftledger` and for spark-submit."""

from shiftledger.cli import main

if __name__ == "__main__":
    main()
