from eventmoves.cli import main

main()
