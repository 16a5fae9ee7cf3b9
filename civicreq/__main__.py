from civicreq.cli import main

main()
