import sys

from cinemetrics.cli import main

sys.exit(main())
