"""User account jobs: selective backup, restore with new ids, and maintenance."""
