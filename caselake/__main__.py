from caselake.cli import main

main()
