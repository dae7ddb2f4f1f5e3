import sys

from rowmend.cli import main

sys.exit(main())
