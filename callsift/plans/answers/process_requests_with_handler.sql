-- uses: url_replies
SELECT * FROM url_replies
