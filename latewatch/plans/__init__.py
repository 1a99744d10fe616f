"""The scheduled jobs, each a fixed sequence of steps over one lake."""
