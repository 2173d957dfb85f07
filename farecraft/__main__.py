from farecraft.cli import main

main()
