"""Extract the main text of web pages with a recurrent block labeller."""
