"""The four fraud detection rules, the fraud report, and derived views for investigators."""
