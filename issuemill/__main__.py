import sys

from issuemill.cli import main

sys.exit(main())
