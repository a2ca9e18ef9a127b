"""Models trained on logs and incidents, for cases that static rules handle poorly."""
