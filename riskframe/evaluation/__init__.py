"""Binary classifier evaluation for any number of groups, without collecting scores to the driver."""
