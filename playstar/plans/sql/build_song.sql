SELECT * FROM song_dim
