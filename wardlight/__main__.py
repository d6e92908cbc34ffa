import sys

from wardlight.cli import main

sys.exit(main())
