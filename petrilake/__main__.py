from petrilake.cli import main

raise SystemExit(main())
