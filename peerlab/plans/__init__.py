"""Jobs: each reads the stored school tables under a root folder and runs one operator."""
