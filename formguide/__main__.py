import sys

from formguide.cli import main

if __name__ == "__main__":
    sys.exit(main())
