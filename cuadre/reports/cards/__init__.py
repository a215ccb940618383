"""Store cards: holders, credit and instalments."""
