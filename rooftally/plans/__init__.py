"""Plans that derive the indicators, merge them into history and publish them."""
