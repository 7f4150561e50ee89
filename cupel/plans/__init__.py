"""Config-driven loads: cleansing rules, bronze and silver assets, and the pipelines that run them."""
