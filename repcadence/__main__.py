from repcadence.cli import main

main()
