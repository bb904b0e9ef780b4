"""Business reports on operators, agents and customers."""
