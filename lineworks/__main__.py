"""``python -m lineworks <job> ...``: run a load job (see ``lineworks.plans.cli``)."""

from lineworks.plans.cli import main

main()
