SELECT * FROM video_uploads
