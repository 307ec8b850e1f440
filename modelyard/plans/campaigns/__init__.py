"""Email campaign jobs: open analysis, open prediction and its evaluation, and recipient targeting."""
