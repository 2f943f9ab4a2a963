import sys

from marketloom.cli import main

sys.exit(main())
