import sys

from forgepulse.cli import main

sys.exit(main())
