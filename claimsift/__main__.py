import sys

from claimsift.cli import main

sys.exit(main())
