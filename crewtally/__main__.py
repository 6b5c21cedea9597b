from crewtally.cli import main

main()
