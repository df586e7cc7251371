import sys

from formguide.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
