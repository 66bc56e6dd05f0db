"""Jobs that apply and audit brand dictionaries."""
