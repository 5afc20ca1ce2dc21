import sys

from tripmill.cli import main

sys.exit(main())
