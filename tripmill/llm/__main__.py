import sys

from tripmill.llm.commands import main

sys.exit(main())
