"""Entry point for ``python -m tallyhouse``, which runs one job from the command line."""

from tallyhouse.cli.main import main

if __name__ == "__main__":
    main()
