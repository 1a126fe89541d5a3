"""Jobs that cogroup email addresses and phone numbers by name."""
