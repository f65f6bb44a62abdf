from labelflow.cli import main

main()
