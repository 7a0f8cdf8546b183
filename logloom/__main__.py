from logloom.jobs import main

main()
