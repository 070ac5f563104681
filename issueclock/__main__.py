from issueclock.cli import main

main()
