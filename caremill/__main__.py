from caremill.cli import main

main()
