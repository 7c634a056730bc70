from reelsift.llm.cli import main

main()
