import sys

from wardhouse.cli import main

sys.exit(main())
